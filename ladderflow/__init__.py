"""ladderflow: Spark jobs for ranked-game data.

It reads landed ladder, match-history, match and account responses, ranks
players into leaderboards, finds the recent matches of the top players,
flattens them into a per-player fact table kept current by idempotent upserts,
and reports on champions, players, ladders and fetches.
"""

__version__ = "0.1.0"
