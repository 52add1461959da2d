"""campuslake: a Spark warehouse for a university timetable service and its chat bot.

The library turns raw feeds (rooms, class slots, users, timetable rows, bot actions and
group changes) into deduplicated, keyed tables, a star schema with type-2 user history,
and reports on bot usage and teaching load. Every job is a DataFrame plan that runs on
Spark; paths are always passed in by the caller.
"""

from campuslake.session import configure, work_dir

__all__ = ["configure", "work_dir"]
