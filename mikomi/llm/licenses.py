"""License notice detection using a positional inverted index of rare template words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. A template
matches when all of its key phrases and enough of its total weight appear at the expected relative
positions. Every match must therefore contain one of the template's rarest words, so only those
words get *postings*. Each occurrence in a text is looked up in the index. Its position minus its
template offset gives a candidate start, from which text and template are compared word by word.

Full texts are not shuffled, and all executor-side logic uses the DataFrame API.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mikomi.llm.documents import row_key, text_or_empty
from mikomi.llm.license_templates import DEFAULT_TEMPLATES, Template
from mikomi.operators.lookup import Lookup
from mikomi.session import create_local_dataframe

# Matches digits, lowercase ASCII letters and all non-ASCII characters. The equivalent negated
# class of separators is several times slower in Java's regex engine.
WORD = "[0-9a-z\x80-\U0010ffff]+"

_SEGMENT_WORDS = 32
_POSTING_SCHEMA = """word string, offset int, rarer array<int>, label string, is_base boolean,
    terms array<struct<word: string, weight: double, is_key: boolean>>"""


class _Term(NamedTuple):
    """A template word and its normalized IDF weight."""

    word: str
    weight: float
    is_key: bool


@dataclass(frozen=True)
class LicenseIndex:
    """Inverted index of ``rare_words`` that covers every match scoring at least ``min_score``."""

    postings: DataFrame
    rare_words: list[str]
    longest_template: int
    min_score: float


def build_index(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_score: float = 0.7,
) -> LicenseIndex:
    """Index ``templates`` by their words with the lowest document frequency in ``docs``."""
    parsed_templates = [list(_parse_template(template)) for template in templates]
    idf = _compute_idf(
        docs, {word for tokens in parsed_templates for word, _ in tokens}
    )
    postings = []
    for template, tokens in zip(templates, parsed_templates):
        total_idf = sum(idf[word] for word, _ in tokens)
        terms = [_Term(word, idf[word] / total_idf, is_key) for word, is_key in tokens]
        offsets = list(_select_rare_offsets(terms, min_score))
        postings += [
            (
                terms[offset].word,
                offset,
                offsets[:rank],
                template.label,
                template.is_base,
                terms,
            )
            for rank, offset in enumerate(offsets)
        ]
    rare_words = sorted({posting[0] for posting in postings})
    postings_df = create_local_dataframe(docs.sparkSession, postings, _POSTING_SCHEMA)
    return LicenseIndex(
        postings_df, rare_words, max(map(len, parsed_templates)), min_score
    )


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return doc_id, n_words and sorted ``matches`` (start, label, is_base, score) for each row.

    Word positions are zero-based; ``start`` is negative if the text begins partway through a
    notice. Matches may overlap. The score is the fraction of the template's weight that matched.
    Null and empty texts have no words and no matches.
    """
    # Salt the grouping key with the partition id so that a heavily duplicated row is not
    # re-expanded in a single task.
    tokenized = docs.select(
        F.spark_partition_id().alias("task"), row_key(), "doc_id", _extract_words()
    )
    candidates = Lookup(index.postings, ["word"]).attach_to(
        _find_rare_word_hits(tokenized, index), "left"
    )
    aligned = candidates.withColumn("start", F.col("position") - F.col("offset"))
    match_mask = F.transform(
        "terms", lambda t, i: t.word.eqNullSafe(_word_at(F.col("start") + i))
    )
    compared = aligned.withColumn("present", match_mask)
    doc_matches = compared.groupBy("task", "row_key", "doc_id", "n_words").agg(
        F.count_if(F.isnull("position")).alias("copies"),
        F.sort_array(F.collect_set(_verify_match(index.min_score))).alias("matches"),
    )
    with_duplicates = doc_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select("doc_id", F.col("n_words").cast("bigint"), "matches")


def _find_rare_word_hits(tokenized: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return each rare ``word`` and its ``position``, plus one null sentinel row per text.

    Sentinel rows are used to count input rows. Each hit carries only a context window
    (``nearby``), which avoids copying a long text once per hit.
    """

    def segment_start_if_rare(word: Column, position: Column) -> Column:
        return F.when(word.isin(index.rare_words), position - position % _SEGMENT_WORDS)

    def extract_context(segment_start: Column) -> Column:
        context_start = F.greatest(segment_start - index.longest_template, F.lit(0))
        # Fetch words by index because ``slice`` is linear in the size of the whole array.
        word_indices = F.sequence(
            context_start, segment_start + _SEGMENT_WORDS + index.longest_template
        )
        context_words = F.transform(word_indices, lambda i: F.get("words", i))
        return F.struct(
            segment_start.alias("first"),
            context_start.alias("origin"),
            context_words.alias("nearby"),
        )

    segment_starts = F.array_distinct(
        F.array_compact(F.transform("words", segment_start_if_rare))
    )
    with_counts = tokenized.withColumn("n_words", F.size("words"))
    contexts = with_counts.select(
        "*",
        F.inline(F.array_append(F.transform(segment_starts, extract_context), None)),
    )
    segment_positions = F.sequence("first", F.col("first") + _SEGMENT_WORDS - 1)
    hit_positions = F.filter(
        segment_positions, lambda position: _word_at(position).isin(index.rare_words)
    )
    hits = contexts.drop("words").withColumn("position", F.explode_outer(hit_positions))
    return hits.withColumn("word", _word_at(F.col("position")))


def _word_at(position: Column) -> Column:
    return F.get("nearby", position - F.col("origin"))


def _verify_match(min_score: float) -> Column:
    """Return a match struct if the ``present`` terms satisfy the template, otherwise null.

    To avoid duplicates, only the posting for the rarest matched word emits the match.
    """
    missing_terms = F.filter("terms", lambda _, i: ~F.get("present", i))
    score = 1 - F.aggregate(
        missing_terms, F.lit(0.0), lambda acc, term: acc + term.weight
    )
    has_key_phrases = ~F.exists(missing_terms, lambda term: term.is_key)
    is_rarest_hit = ~F.exists("rarer", lambda offset: F.get("present", offset))
    match = F.struct("start", "label", "is_base", score.alias("score"))
    return F.when(has_key_phrases & is_rarest_hit & (score >= min_score), match)


def _extract_words() -> Column:
    lower_case = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lower_case, F.lit(WORD), 0).alias("words")


def _parse_template(template: Template) -> Iterator[tuple[str, bool]]:
    """Yield each template word and whether it belongs to a key phrase."""
    lower_case = template.text.encode().lower().decode()
    for i, part in enumerate(re.split(r"[\[\]]", lower_case)):
        yield from ((word, i % 2 == 1) for word in re.findall(WORD, part))


def _compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count documents."""
    doc_terms = F.array_distinct(
        F.filter(_extract_words(), lambda word: word.isin(sorted(vocabulary)))
    )
    occurrences = docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
    doc_freqs = dict(occurrences.groupBy("word").count().collect())
    num_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _select_rare_offsets(terms: list[_Term], min_score: float) -> Iterator[int]:
    """Yield term offsets by descending weight until any match must include at least one."""
    cumulative_weight = 0.0
    for offset in sorted(
        range(len(terms)), key=lambda i: (-terms[i].weight, not terms[i].is_key)
    ):
        yield offset
        cumulative_weight += terms[offset].weight
        if terms[offset].is_key or 1 - cumulative_weight < min_score - 1e-9:
            return
