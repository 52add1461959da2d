"""Erased accounts leave every stored file, and the figures become what the others give."""

import pytest

from campuslake import configure
from campuslake.plans import erasure
from campuslake.plans.normalise import Normalised
from campuslake.sources.feeds import Feeds
from campuslake.sources.tables import TableStore
from tests.tiny import write_feeds


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    configure(spark)
    return Feeds(spark, write_feeds(spark, str(tmp_path_factory.mktemp("tiny"))))


def test_snapshots_of_another_run_are_listed_and_kept(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    first.write_release("normalised", {"users": spark.range(2)})
    old = first.release_folders("normalised")["users"]
    later = TableStore(spark, str(tmp_path))
    later.write_release("normalised", {"users": spark.range(1)})
    assert erasure.superseded_snapshots(later) == [old] and not later.discard(old)
    assert spark.read.parquet(old).count() == 2 and first.discard(old) and erasure.superseded_snapshots(later) == []
