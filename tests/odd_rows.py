"""Edge-case rows to append to the sample tables. All rows are synthetic."""

from __future__ import annotations

from tests.support import timestamp_at, make_post

_DUPLICATE_POST = make_post(
    1, "OMA is good #copied", 600, location="Ardwenna", author_id=1
)

POSTS = [
    *[_DUPLICATE_POST] * 40,
    # Redeliveries that differ from the first delivery in the fields used for filtering.
    make_post(2, "Wardens are bad", 700, lang="fr", author_id=1),
    make_post(
        2,
        "Wardens are bad",
        700,
        received_at=timestamp_at(days=1),
        author_id=1,
        location="Isle in",
    ),
    make_post(3, "Lanterns are great great great #aa #bb", 800, author_id=2),
    make_post(
        3,
        "OMA is terrible #cc #oma",
        800,
        received_at=timestamp_at(900),
        kind="repost",
        parent_id=1,
    ),
    make_post(4, None, 0, location="", parent_id=1),
    make_post(5, "", 5, location=" # ", parent_id=4),
    make_post(6, "good", 10, lang=None, parent_id=5),
    make_post(7, "not bad", 10, location="Belby,IN", parent_id=6),
    make_post(8, "#wardens # ## [oma", 10, location="Lusken & Quévarre, QV"),
    make_post(
        9,
        "open meadow alliance but " + "very good a not bad #oma " * 3000,
        location="tull",
    ),
    # A self-reply, a cycle with a reply into it, a cycle with a topic, and a missing parent.
    make_post(10, "good", parent_id=10),
    make_post(11, "good", parent_id=12),
    make_post(12, "bad", parent_id=11),
    make_post(13, "good", parent_id=12),
    make_post(14, "oma", parent_id=15),
    make_post(15, "bad", parent_id=14),
    make_post(16, "good", parent_id=-1),
    make_post(17, "oma good", parent_id=16),
    *(
        make_post(1000 + n, "good" if n else "oma", n, parent_id=999 + n)
        for n in range(300)
    ),
    # Gaps of exactly five minutes, and of five minutes plus one microsecond.
    *(
        make_post(20 + n, "oma bad", s, author_id=3)
        for n, s in enumerate((0, 300, 600, 900.000001))
    ),
    # Arrivals on slot, stop and cutover boundaries, and a slot with no qualifying posts.
    make_post(30, "oma good", received_at=timestamp_at(hours=36), location="Morvalen"),
    make_post(31, "oma good", received_at=timestamp_at(days=2), location="Morvalen"),
    make_post(32, "nothing", received_at=timestamp_at(-1)),
]

RAW_MESSAGES = [
    (-1, timestamp_at(-1), '{"text":"OMA\\nwins","lang":"en"}'),
    (
        -2,
        timestamp_at(),
        '{"text":"[x] oma good","lang":"en","user":{"location":"Ardwenna","id":"7"}}',
    ),
    (
        -3,
        timestamp_at(),
        '{"text":"oma","lang":"en","user":"Ardwenna","id":1.5,"ts":"soon"}',
    ),
    (
        -4,
        timestamp_at(),
        '{"text":"","lang":5,"user":{},"quoted":{"text":"oma","lang":"en"}}',
    ),
    (
        -5,
        timestamp_at(),
        ' {"text":"Quellmar\'s plan","lang":"en","ts":"2024-05-13T09:05:00+02:00"}\n',
    ),
    (-6, timestamp_at(), '{"Text":"oma"}'),
    (-7, timestamp_at(), "null"),
    (-8, timestamp_at(days=9), None),
]

POST_LINES = [
    (-1, timestamp_at(), "regional", "[IN[ oma good [AD]"),
    (-2, timestamp_at(), "regional", "oma good [IN"),
    (-3, timestamp_at(), "regional", "oma bad []"),
    (-4, timestamp_at(), "regional", "oma bad ]"),
    (-5, timestamp_at(), "regional", "oma good [QV]]"),
    (-6, timestamp_at(), "national", "OMA's not... good, OMA!"),
    (-7, timestamp_at(), "other", "oma good [IN]"),
]

_FORM_BODY = "lantern=1&warden=2.&oma=-3e2"

PAYLOADS = [
    # A timestamp tie, an arrival exactly on a tick, rejected payloads on and within a gap's
    # boundaries, and a gap spanning many blocks.
    (-1, 1, timestamp_at(5), "national", _FORM_BODY),
    (-2, 1, timestamp_at(5), "national", "oma=0&lantern=0&warden=0"),
    (-3, 1, timestamp_at(10), "national", _FORM_BODY),
    (-4, 1, timestamp_at(10), "national", ""),
    (-5, 1, timestamp_at(10.000001), "national", None),
    (-6, 1, timestamp_at(hours=2), "national", "lantern=.5&warden=0&oma=0"),
    (-7, 1, timestamp_at(hours=4), "national", "l%61ntern=%2B1&warden=0&oma=0&oma=nan"),
    (-8, 1, timestamp_at(hours=4), "national", "oma=nan&lantern=0&warden=0&oma=0"),
    (
        -9,
        1,
        timestamp_at(1),
        "regional",
        '{"IN":{"OMA":"0.5","Wardens":"0.50","Lanterns":1},"AD":5,"XX":{}}',
    ),
    (-10, 1, timestamp_at(hours=7), "regional", '{"QV":{"OMA":"-0.0","oma":"9"}}'),
    (-11, 1, timestamp_at(hours=3), "regional", _FORM_BODY),
    (-12, 2, timestamp_at(), "other", _FORM_BODY),
    (-13, 3, timestamp_at(), "national", '{"IN":{"OMA":"0.5"}}'),
]

POST_LABELS = [
    (1, 1, False),
    (2, -1, True),
    (3, 7, False),
    (4, 0, False),
    (5, None, True),
    (-1, 1, True),
]

LEXICON_LINES = [
    (-1, "good\t-4"),
    (-2, "very\t3"),
    (-3, "\t1"),
    (-4, "copied\t+4.0 \r"),
    (-5, "copied\t1."),
]

EDGE_CASE_ROWS = {
    "posts": POSTS,
    "raw_messages": RAW_MESSAGES,
    "post_lines": POST_LINES,
    "payloads": PAYLOADS,
    "post_labels": POST_LABELS,
    "lexicon_lines": LEXICON_LINES,
    # A duplicate term, an empty term, and entries for a topic and a region that are not reported.
    "keywords": [
        (100, "oma", "Wardens"),
        (5000, "", "OMA"),
        (-1, "#polls", "Pollsters"),
    ],
    "region_aliases": [(100, "isle", "IN"), (-1, "veldrany", "ZZ")],
    "region_gate": [("in",)],
}
