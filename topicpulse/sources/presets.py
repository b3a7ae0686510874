"""Preset lookup tables for the 2019 Canadian federal election.

Known defects in the original lists are preserved so that historical results can be reproduced:
'justin trudeau' and '#conservatives' are concatenated, and Quebec has no alias.
`Rules(tables, corrected=True)` works around both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.functions.valence import ENGLISH_NEGATORS, MODIFIER, NEGATOR
from topicpulse.operators.frames import create_literal_df
from topicpulse.sources.schemas import SCHEMAS

# Keywords for each party, in priority order.
PARTY_TERMS = {
    "Liberals": (
        "#liberal",
        "#liberals",
        "#lpc",
        "#trudeau",
        "#justintrudeau",
        "justintrudeau",
        "trudeau",
        "liberal",
        "liberals",
        "liberal party of canada",
        "justin trudeau#conservatives",
    ),
    "Conservatives": (
        "#conservative",
        "#cpc",
        "#scheer",
        "#andrewscheer",
        "conservatives",
        "conservative",
        "cpc",
        "andrew scheer",
        "scheer",
        "conservative party of canada",
    ),
    "NDP": (
        "#ndp",
        "#newdemocraticparty",
        "#jagmeetsingh",
        "#jagmeet",
        "ndp",
        "new democratic party",
        "jagmeet singh",
        "jagmeet",
    ),
}

# Rows of (party, form field, map code, tie-break rank).
PARTIES = [
    ("Liberals", "liberal", 0, 2),
    ("Conservatives", "conservative", 1, 1),
    ("NDP", "ndp", 2, 3),
]

# Rows of (province code, name, aliases), in priority order.
# The lowercased names and codes make up the `region_gate` prefilter.
PROVINCES = [
    ("ON", "Ontario", ("ontario", "on")),
    ("QC", "Quebec", ()),
    ("AB", "Alberta", ("alberta", "ab")),
    ("MB", "Manitoba", ("manitoba", "mb")),
    ("NS", "Nova Scotia", ("nova", "scotia", "ns")),
    ("BC", "British Columbia", ("british", "columbia", "bc")),
    ("NB", "New Brunswick", ("brunswick", "nb")),
    ("NL", "Newfoundland and Labrador", ("newfoundland", "labrador", "nl")),
    ("PE", "Prince Edward Island", ("prince", "edward", "island", "pe")),
    ("SASK", "Saskatchewan", ("saskatchewan", "sask")),
]

# Common English intensifiers and dampeners, keyed by their adjustment to the next word's valence.
MODIFIERS = {
    0.293: "absolutely completely deeply extremely highly hugely really so totally utterly very",
    -0.293: "almost barely kinda less marginally partly scarcely slightly somewhat sorta",
}


def canada_2019(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the lookup tables keyed by table name, as `Tables` expects.

    The lexicon contains only modifiers and negators. Load sentiment words with `LexiconStore`.
    """
    terms = [
        (term, party)
        for party, party_terms in PARTY_TERMS.items()
        for term in party_terms
    ]
    aliases = [
        (alias, code)
        for code, _, province_aliases in PROVINCES
        for alias in province_aliases
    ]
    tables = {
        "keywords": [(priority, *entry) for priority, entry in enumerate(terms)],
        "topic_dim": PARTIES,
        "region_dim": [(code, name) for code, name, _ in PROVINCES],
        "region_aliases": [
            (priority, *entry) for priority, entry in enumerate(aliases)
        ],
        "region_gate": [
            [fragment.lower()]
            for code, name, _ in PROVINCES
            for fragment in (name, code)
        ],
        "lexicon": [
            *(
                (word, MODIFIER, valence)
                for valence, words in MODIFIERS.items()
                for word in words.split()
            ),
            *((word, NEGATOR, 0.0) for word in ENGLISH_NEGATORS),
        ],
    }
    return {
        name: create_literal_df(spark, rows, SCHEMAS[name])
        for name, rows in tables.items()
    }
