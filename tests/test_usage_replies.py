"""Replies about a user's own usage, and exports that lack columns."""

import datetime as dt
from collections import Counter, defaultdict
from campuslake import entrypoints as q
from campuslake.plans import usage_replies
from campuslake.sources.tables import TableStore


def direct_replies(actions, accounts):
    own = defaultdict(list)
    for tg_id, kind, command, at in actions:
        own[tg_id].append((kind, command, at))
    for tg_id in accounts:
        rows = own[tg_id]
        days = {at.date() for *_, at in rows}
        streak = max((next(n for n in range(1, 400) if day + dt.timedelta(days=n) not in days) for day in days), default=0)
        commands = Counter(command for kind, command, _ in rows if kind == "COMMAND" and command is not None)
        favourite = min(commands, key=lambda c: (-commands[c], c), default=None)
        yield tg_id, len(rows), len(days), streak, favourite, max((at for *_, at in rows), default=None)


def test_replies_match_a_direct_count(spark, odd_dir, sf001, tmp_path):
    for number, folder in enumerate((odd_dir, sf001)):
        n = q._normalised(spark, folder)
        actions = n.account_actions.where("timestamp is not null").select("tg_id", "action_type", "command_name", "timestamp").collect()
        accounts = [r["tg_id"] for r in n.accounts.select("tg_id").collect()]
        store = TableStore(spark, str(tmp_path / str(number)))
        found = usage_replies.store_replies(store, usage_replies.my_stats_replies(n.account_actions, n.accounts)).collect()
        assert sorted(map(tuple, found)) == sorted(direct_replies(actions, accounts))
        one = usage_replies.reply_to(store, accounts[0])
        assert [tuple(r) for r in one.collect()] == [tuple(r) for r in found if r["tg_id"] == accounts[0]]
