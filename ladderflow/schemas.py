"""Fixed read schemas for the landed API responses and the two stored tables.

Every reader in this package passes one of these schemas explicitly, so no job
ever infers a schema from the data, and column pruning can narrow the parquet
read to the fields a job touches.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns shared by every landed response table: the request id, the time the
# response landed (UTC) and the HTTP status of the request.
_ENVELOPE = [
    T.StructField("fetch_id", T.LongType()),
]

LADDER_PAGES = T.StructType(
    _ENVELOPE
    + [
        T.StructField("platform", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        # The raw JSON text of the ladder response. It stays text until the
        # entries are unnested so that absent keys can be told from nulls.
        T.StructField("body", T.StringType()),
    ]
)

MATCH_HISTORIES = T.StructType(
    _ENVELOPE
    + [
        T.StructField("puuid", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.ArrayType(T.StringType())),
    ]
)

PARTICIPANT = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("summonerName", T.StringType()),
        T.StructField("championName", T.StringType()),
        T.StructField("championId", T.IntegerType()),
        T.StructField("teamId", T.IntegerType()),
        T.StructField("teamPosition", T.StringType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("goldEarned", T.IntegerType()),
        T.StructField("champLevel", T.IntegerType()),
        T.StructField("totalMinionsKilled", T.IntegerType()),
    ]
)

MATCH_INFO = T.StructType(
    [
        T.StructField("gameId", T.LongType()),
        T.StructField("gameCreation", T.LongType()),
        T.StructField("gameDuration", T.IntegerType()),
        T.StructField("gameEndTimestamp", T.LongType()),
        T.StructField("queueId", T.IntegerType()),
        T.StructField("platformId", T.StringType()),
        T.StructField("gameVersion", T.StringType()),
        T.StructField("participants", T.ArrayType(PARTICIPANT)),
    ]
)

MATCH_DOCS = T.StructType(
    _ENVELOPE
    + [
        T.StructField("match_ref", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "body",
            T.StructType(
                [
                    T.StructField(
                        "metadata",
                        T.StructType(
                            [
                                T.StructField("dataVersion", T.StringType()),
                                T.StructField("matchId", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField("info", MATCH_INFO),
                ]
            ),
        ),
    ]
)

SUMMONER_DOCS = T.StructType(
    _ENVELOPE
    + [
        T.StructField("summoner_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "body",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("accountId", T.StringType()),
                    T.StructField("puuid", T.StringType()),
                    T.StructField("profileIconId", T.IntegerType()),
                    T.StructField("revisionDate", T.LongType()),
                    T.StructField("summonerLevel", T.LongType()),
                ]
            ),
        ),
    ]
)

PARTICIPANT_STATS = T.StructType(
    [
        T.StructField("matchId", T.LongType()),
        T.StructField("puuid", T.StringType()),
        T.StructField("summonerName", T.StringType()),
        T.StructField("championName", T.StringType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("lp", T.IntegerType()),
        T.StructField("ladderRank", T.IntegerType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("leaderboardRank", T.IntegerType()),
        T.StructField("leaguePoints", T.IntegerType()),
        T.StructField("rank", T.StringType()),
        T.StructField("wins", T.IntegerType()),
        T.StructField("losses", T.IntegerType()),
        T.StructField("veteran", T.BooleanType()),
        T.StructField("inactive", T.BooleanType()),
        T.StructField("freshBlood", T.BooleanType()),
        T.StructField("hotStreak", T.BooleanType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

# One ladder entry as it appears inside the ladder response text. A value of
# the wrong JSON type (for example leaguePoints given as a string) parses as
# null, which is what the leaderboard rules ask for.
LADDER_ENTRY = T.StructType(
    [
        T.StructField("summonerId", T.StringType()),
        T.StructField("puuid", T.StringType()),
        T.StructField("leaguePoints", T.IntegerType()),
        T.StructField("rank", T.StringType()),
        T.StructField("wins", T.IntegerType()),
        T.StructField("losses", T.IntegerType()),
        T.StructField("veteran", T.BooleanType()),
        T.StructField("inactive", T.BooleanType()),
        T.StructField("freshBlood", T.BooleanType()),
        T.StructField("hotStreak", T.BooleanType()),
    ]
)

LADDER_FLAGS = ["veteran", "inactive", "freshBlood", "hotStreak"]

# Column limits of the stored tables, in characters.
MAX_PUUID = 100
MAX_SUMMONER_NAME = 100
MAX_CHAMPION_NAME = 50
MAX_RANK = 10

BAN = T.StructType(
    [
        T.StructField("pickTurn", T.IntegerType()),
        T.StructField("championId", T.IntegerType()),
        T.StructField("championName", T.StringType()),
    ]
)
DRAFT_TEAM = T.StructType([T.StructField("teamId", T.IntegerType()), T.StructField("bans", T.ArrayType(BAN))])

DRAFT_DOCS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("match_ref", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "body",
            T.StructType([T.StructField("gameVersion", T.StringType()), T.StructField("teams", T.ArrayType(DRAFT_TEAM))]),
        ),
    ]
)

TIMELINE_PLAYER = T.StructType([T.StructField("participantId", T.IntegerType()), T.StructField("puuid", T.StringType())])
TIMELINE_EVENT = T.StructType(
    [
        T.StructField("second", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("participantId", T.IntegerType()),
        T.StructField("itemId", T.LongType()),
    ]
)

TIMELINE_DOCS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("match_ref", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "body",
            T.StructType(
                [T.StructField("participants", T.ArrayType(TIMELINE_PLAYER)), T.StructField("events", T.ArrayType(TIMELINE_EVENT))]
            ),
        ),
    ]
)

ITEM_CATALOGUE = T.StructType(
    [
        T.StructField("itemId", T.LongType()),
        T.StructField("itemName", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("completed", T.BooleanType()),
    ]
)

# Tables of rows that a match's current document gives. `fetched_at` and
# `fetch_id` tell which document that was.
_SOURCE_DOCUMENT = [
    T.StructField("match_ref", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()),
]

GAMES = T.StructType(
    _SOURCE_DOCUMENT
    + [
        T.StructField("gameId", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("platform", T.StringType()),
        T.StructField("queueId", T.IntegerType()),
        T.StructField("patch", T.StringType()),
        T.StructField("players", T.IntegerType()),
        T.StructField("winner", T.IntegerType()),
    ]
)

ITEM_PURCHASES = T.StructType(
    _SOURCE_DOCUMENT
    + [
        T.StructField("pos", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("participantId", T.IntegerType()),
        T.StructField("puuid", T.StringType()),
        *ITEM_CATALOGUE.fields,
    ]
)

LANDED = {
    "ladder_pages": LADDER_PAGES,
    "match_histories": MATCH_HISTORIES,
    "match_docs": MATCH_DOCS,
    "summoner_docs": SUMMONER_DOCS,
    "participant_stats": PARTICIPANT_STATS,
    "players": PLAYERS,
    "draft_docs": DRAFT_DOCS,
    "timeline_docs": TIMELINE_DOCS,
    "item_catalogue": ITEM_CATALOGUE,
}

# One small field of each nested body: enough to tell a null body from others.
SMALL_BODIES = {
    "match_docs": T.StructType([T.StructField("info", T.StructType([T.StructField("gameId", T.LongType())]))]),
    "summoner_docs": T.StructType([T.StructField("summonerLevel", T.LongType())]),
}


def outcome_schema(name: str) -> T.StructType:
    """Schema of a landed table with as little of its bodies as shows whether there is one."""
    return T.StructType(
        [T.StructField(f.name, SMALL_BODIES.get(name, f.dataType)) if f.name == "body" else f for f in LANDED[name].fields]
    )


# Longest text, in characters, and key of each stored table.
STORED_LIMITS = {
    "participant_stats": {"puuid": MAX_PUUID, "summonerName": MAX_SUMMONER_NAME, "championName": MAX_CHAMPION_NAME},
    "players": {"puuid": MAX_PUUID, "rank": MAX_RANK},
}
STORED_KEYS = {"participant_stats": ("matchId", "puuid"), "players": ("puuid",)}

STORED_COLUMNS = [f.name for f in PARTICIPANT_STATS.fields]
PLAYER_COLUMNS = [f.name for f in PLAYERS.fields]
