import random
import re
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from footfall.llm.url_filters import apply_blocklist, validity_intervals
from tests.support import get_physical_plan, collect_sorted_rows, table

CHANGES_SCHEMA = "pattern string, action string, listed_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def hour(offset):
    return datetime(2024, 3, 9) + timedelta(hours=offset)


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("A.org", "block", hour(1)),
        ("a.org/", "remove", hour(5)),
        (".a.org", " Block", hour(7)),
    ]
    changes += [
        ("a.org", "allow", hour(7)),
        ("https://b.org/X/", "allow", hour(2)),
        ("b.org/X", "allow", hour(2)),
    ]
    changes += [
        (None, "block", hour(1)),
        ("", "block", hour(1)),
        ("c.org", None, hour(1)),
        ("c.org", "block", None),
    ]
    assert collect_sorted_rows(
        validity_intervals(table(spark, changes, CHANGES_SCHEMA))
    ) == [
        ("a.org", hour(1), "block", hour(5)),
        ("a.org", hour(7), "block", None),
        ("b.org/X", hour(2), "allow", None),
    ]


def test_blocklist_handles_interval_boundaries_precedence_and_edge_cases(spark):
    changes = [
        ("a.org", "block", hour(1)),
        ("a.org", "remove", hour(50)),
        ("a.org/ok", "allow", hour(3)),
    ]
    cases = [
        ("http://a.org", hour(0), None),
        ("http://a.org", hour(1), "a.org"),
        ("http://a.org", hour(1), "a.org"),
        ("http://a.org", hour(50), None),
        ("HTTPS://me:pw@WWW.A.ORG.:8080?x=/ok", hour(9), "a.org"),
        ("a.org/ok/1#top", hour(2), "a.org"),
        ("a.org/ok/1#top", hour(3), "a.org/ok"),
        ("http://a.org/okay", hour(3), "a.org"),
        ("http://" + "x." * 9000 + "a.org/ok" + "/y" * 9000, hour(99), "a.org/ok"),
        ("http://nota.org/a.org", hour(3), None),
        ("http://a.org@b.org/", hour(3), None),
        ("http://[::1]:80/", hour(3), None),
        ("http://a.org", None, None),
        ("", hour(3), None),
        (None, hour(3), None),
    ]
    captures = table(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        CAPTURES_SCHEMA,
    )
    conflicting_columns = dict.fromkeys(
        ["capture", "entry", "day", "pattern", "blocked"], lit("mine")
    )
    result = apply_blocklist(
        captures.withColumns(conflicting_columns), table(spark, changes, CHANGES_SCHEMA)
    )
    expected = [
        (page_id, case[2], case[2] == "a.org", "mine", "mine")
        for page_id, case in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(result, "page_id", "pattern", "blocked", "capture", "entry")
        == expected
    )
    assert not re.search("Python|NestedLoop|Cartesian", get_physical_plan(result))


def test_blocklist_matches_replay_of_long_change_history(spark):
    rng = random.Random(1)
    most_specific_first = ["m.a.org/x", "m.a.org", "a.org/x/y", "a.org", "org"]
    actions = ["block", "allow", "remove", "remove"]
    changes = [
        (rng.choice(most_specific_first), rng.choice(actions), hour(offset))
        for offset in range(0, 900, 3)
    ]
    patterns_by_url = {
        "http://m.a.org/x/y": most_specific_first,
        "http://a.org/x": ["a.org", "org"],
        "http://b.com/x": [],
    }
    captures = [
        (page_id, rng.choice(list(patterns_by_url)), hour(rng.randrange(-9, 999)))
        for page_id in range(2000)
    ]

    def replay_changes(url, fetched_at):
        state = {
            pattern: action
            for pattern, action, listed_at in changes
            if listed_at <= fetched_at
        }
        active = [
            (pattern, state[pattern])
            for pattern in patterns_by_url[url]
            if state.get(pattern, "remove") != "remove"
        ]
        return active[0] if active else (None, None)

    result = apply_blocklist(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, changes, CHANGES_SCHEMA)
    )
    assert collect_sorted_rows(result, "page_id", "pattern", "action") == [
        (page_id, *replay_changes(*rest)) for page_id, *rest in captures
    ]


def test_empty_tables(spark):
    captures = [(1, "a.org", hour(1))]
    changes = [("a.org", "block", hour(0))]
    assert collect_sorted_rows(
        apply_blocklist(
            table(spark, captures, CAPTURES_SCHEMA), table(spark, [], CHANGES_SCHEMA)
        ),
        "blocked",
    ) == [(False,)]
    assert (
        apply_blocklist(
            table(spark, [], CAPTURES_SCHEMA), table(spark, changes, CHANGES_SCHEMA)
        ).collect()
        == []
    )
