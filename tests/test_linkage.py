"""Typing errors are bridged, shared addresses told apart by name, and strangers left alone."""

from __future__ import annotations

from builders import user, users_df
from mailpulse.operators import linkage

ENTRY = "entry_id bigint, user_name string, user_email string"


def test_matches_through_typing_errors(spark):
    """Made-up contacts and entries."""
    people = [user(i, f"Name{i:03d} Family{i * 7 % 100:02d}", f"mail{i:03d}x{i * i}@example.test") for i in range(1, 60)]
    crowd = [user(1000 + i, f"{chr(97 + i % 26) * 4} {chr(97 + i // 26) * 4}", "office@example.test") for i in range(120)]
    contacts = users_df(spark, [*people, *crowd, user(5, email=" ", name=None), (7, None, None, None, None, None, None, None)])
    entries = [(i, p[1], p[2][:4] + p[2][5:]) for i, p in enumerate(people, 1)]
    entries += [(200, "NAME003  family21", " Mail003x9@Example.test"), (201, "bbbb aaa", "ofice@example.test"),
                (202, "Stranger", "someone@else.test"), (203, "Nobody", None), (204, None, "office@example.test")]
    got = {r.entry_id: r.user_id for r in linkage.match_contacts(spark.createDataFrame(entries, ENTRY), contacts).collect()}
    assert got[200] == 3 and got[201] == 1001
    assert not got.keys() & {202, 203, 204}
    assert sum(got.get(i) == i for i in range(1, 60)) >= 57


def test_empty_lists(spark):
    entries = spark.createDataFrame([], ENTRY)
    assert linkage.match_contacts(entries, users_df(spark, [user(1)])).count() == 0


def test_exploded_keys_are_not_broadcast(spark):
    """However small the tables seem, their keys are not gathered in one place."""
    people = spark.range(9).selectExpr("id", "concat('Name ', id) AS name", "concat('user', id, '@example.test') AS email")
    pairs = linkage.candidates(people.withColumnRenamed("id", "entry"), people.withColumnRenamed("id", "contact"))
    lines = pairs._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    assert any("Generate" in line for line in lines)
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            assert not any("Generate" in x for x in lines[i:below])
