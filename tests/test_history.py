"""Film versions, response fields and credits on hand-made rows."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from filmlake.operators import crawl, credits, history, payloads
from tests.test_crawl import FETCH_SCHEMA, PAGE_SCHEMA, T0

SLOTS = ("id bigint, list_id bigint, page int, position int, title string, release_date string, popularity double, "
         "vote_average double, vote_count int, fetched_at timestamp")


def _versions(rows):
    """(id, version, values, from, to, slots) by walking over each film's slots."""
    out = []
    for film in sorted({r[0] for r in rows}):
        own = sorted((r for r in rows if r[0] == film), key=lambda r: (r[9], r[1:4]))
        runs = []
        for r in own:
            if not runs or runs[-1][0] != r[4:9]:
                runs.append([r[4:9], r[9], 0])
            runs[-1][2] += 1
        ends = [run[1] for run in runs[1:]] + [None]
        out += [(film, n, *values, start, end, slots) for n, ((values, start, slots), end) in enumerate(zip(runs, ends), 1)]
    return out


@pytest.mark.parametrize(("unit", "partitions"), [("minute", 1), ("hour", 7), ("day", 3), ("year", 2)])
def test_versions_do_not_depend_on_slices_or_partitions(spark, unit, partitions):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(1, 3), page, rng.randint(1, 20), rng.choice(["A", "A", "A", None]), rng.choice(["", "2020-01-01"]),
             1.5, None, rng.choice([None, 7, 7, 7]), T0 + datetime.timedelta(minutes=rng.randint(0, 90) * rng.choice([1, 1, 60])))
            for page in range(1, 200)]
    rows += [(4, 1, 500 + i, 1, "same", None, None, None, None, T0 + datetime.timedelta(hours=5 * i)) for i in range(9)]
    rows += [(5, 1, 600 + i, 1, "last" if i > 5 else "first", None, None, None, None, T0 + datetime.timedelta(hours=5 * i)) for i in range(9)]
    got = history.film_versions(spark.createDataFrame(rows, SLOTS).repartition(partitions), unit).collect()
    assert sorted(tuple(r) for r in got) == _versions(rows)


def _fetch(number: int, status: int, body, position: int | None = None, minute: int | None = None):
    at = T0 + datetime.timedelta(minutes=number if minute is None else minute)
    return (number, 1, number, status, at, T0, body) if position is None else (number, 1, 1, position, 100 + position, status, at, T0, body)


def test_fields_that_change_their_type_or_appear_later(spark):
    # Responses made up for the test.
    listing = [
        _fetch(1, 200, json.dumps({"results": [{"id": 1, "votes": 3}, {"id": 2, "votes": "3"}, {"id": 3, "votes": None}, 5, "{}"]})),
        _fetch(1, 200, json.dumps({"results": [{"id": 1, "votes": 3}, {"id": 2, "votes": "3"}, {"id": 3, "votes": None}, 5, "{}"]})),
        _fetch(2, 500, json.dumps({"results": [{"id": 1}]})),
        _fetch(3, 200, json.dumps({"results": [{"id": 1, "new": True, "odd key.": [1], "o": {"a": 1}, "f": 1.5}, {}]})),
        _fetch(4, 200, '{"results": [{"id": 1, "id": 2}]}'), _fetch(5, 200, '{"results": [{"id"'), _fetch(6, 200, '{"results": 7}'), _fetch(7, 200, None),
    ]
    details = [_fetch(1, 200, '{"budget": 5, "budget": 6}', 1), _fetch(2, 200, '{"budget": "5"}', 1), _fetch(3, 200, "[1]", 2), _fetch(4, 404, "{}", 3)]
    got = payloads.payload_field_profile(
        spark.createDataFrame(listing, PAGE_SCHEMA).repartition(3), spark.createDataFrame(details, FETCH_SCHEMA), spark.createDataFrame([], FETCH_SCHEMA)).collect()

    def at(minute):
        return T0 + datetime.timedelta(minutes=minute)

    assert sorted(tuple(r) for r in got) == sorted([
        ("listing", "id", "number", 5, 6, at(1), at(4)), ("listing", "votes", "number", 1, 6, at(1), at(1)),
        ("listing", "votes", "string", 1, 6, at(1), at(1)), ("listing", "votes", "null", 1, 6, at(1), at(1)),
        ("listing", "new", "boolean", 1, 6, at(3), at(3)), ("listing", "odd key.", "array", 1, 6, at(3), at(3)),
        ("listing", "o", "object", 1, 6, at(3), at(3)), ("listing", "f", "number", 1, 6, at(3), at(3)),
        ("details", "budget", "number", 1, 2, at(1), at(1)), ("details", "budget", "string", 1, 2, at(2), at(2)),
    ])


def test_credits_of_the_first_slot(spark):
    people = {"cast": [{"name": "Ann", "character": ""}, 5, {"name": 7, "character": " b "}],
              "crew": [{"name": "Ann", "job": "Director", "department": "Directing"}, {"name": "Ann", "job": "Writer"}]}
    page = json.dumps({"results": [{"id": 101}, {"id": 101}, {"id": 103}, {"id": 104}]})
    slots = crawl.listing_slots(spark.createDataFrame([(1, 1, 1, 200, T0, T0, page)], PAGE_SCHEMA))
    fetches = [_fetch(1, 200, json.dumps(people), 1), _fetch(1, 200, json.dumps(people), 1), _fetch(9, 200, '{"cast": [{"name": "later"}]}', 1),
               _fetch(2, 200, '{"cast": [{"name": "second slot"}]}', 2), _fetch(3, 500, json.dumps(people), 3), _fetch(4, 200, '{"cast": {}, "crew": []}', 4)]
    got = credits.film_credits(slots, spark.createDataFrame(fetches, FETCH_SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        (101, "cast", 1, "Ann", "", None, None), (101, "cast", 3, None, " b ", None, None),
        (101, "crew", 1, "Ann", None, "Director", "Directing"), (101, "crew", 2, "Ann", None, "Writer", None)]))
