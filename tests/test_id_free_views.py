"""The id-free views agree with the numbered tables they stand in for."""

from pyspark.sql import functions as F

from campuslake.plans.normalise import Normalised
from campuslake.session import configure
from campuslake.sources.feeds import Feeds
from tests.oracle import assert_same_bag, rows_of


def _norm(spark, path):
    configure(spark)
    return Normalised(Feeds(spark, path))


def test_account_actions_are_user_actions_without_ids(spark, odd_dir):
    n = _norm(spark, odd_dir)
    ids = n.users.select("tg_id", F.col("id").alias("user_id"))
    mapped = n.account_actions.join(ids, "tg_id").select("user_id", "action_type", "command_name", "timestamp", "metadata")
    assert_same_bag(rows_of(mapped), rows_of(n.user_actions.drop("id")))


def test_accounts_are_users_with_group_names(spark, odd_dir):
    n = _norm(spark, odd_dir)
    names = n.groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    want = n.users.join(names, "group_id", "left").select("tg_id", "group_name", "is_admin", "created_at")
    assert_same_bag(rows_of(n.accounts), rows_of(want))


def test_row_sets_have_the_table_sizes(spark, odd_dir):
    n = _norm(spark, odd_dir)
    sets = n.row_sets()
    for name, table in n.tables().items():
        assert sets[name].count() == table.count(), name
