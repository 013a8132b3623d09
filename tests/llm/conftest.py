import pytest

from tests.llm.corpus import NO_BROADCAST_SETTINGS
from tests.support import configured


@pytest.fixture(params=[{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with broadcast joins, then with shuffle joins to simulate large lookup tables."""
    with configured(spark, request.param):
        yield
