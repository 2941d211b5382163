"""Domain presets for basketball season feeds.

The operators are generic; these constants bind them to the feed tables:
natural keys, measure families, the eleven weighted statistics and their
weights, the archetype rules and the play-type vocabulary.
"""

from __future__ import annotations

SEASON = "2024-25"
PREVIOUS_SEASON = "2023-24"
REGULAR = "Regular Season"
PLAYOFFS = "Playoffs"
SEASON_TYPES = (REGULAR, PLAYOFFS)

GROUP = ("season", "season_type")
PLAYER_KEY = ("season", "season_type", "player_id", "team_id")
TEAM_KEY = ("season", "season_type", "team_id")
SLICE_KEY = ("season", "season_type", "team_id", "category")

# Player measure families: table name -> suffix used in the wide table.
FAMILIES = {
    "player_usage": "usage",
    "player_advanced": "advanced",
    "player_misc": "misc",
    "player_scoring": "scoring",
}
BASE = "player_seasons"

# The eleven statistics whose per-game rates are weighted, and their fixed
# importance weights, in this order.
WEIGHTED_STATS = ("fgm", "dreb", "fg3m", "stl", "ast", "ftm", "blk", "pfd", "oreb", "pf", "tov")
STAT_WEIGHTS = {
    "fgm": 0.666284, "dreb": 0.454771, "fg3m": 0.403160, "stl": 0.334396, "ast": 0.302946,
    "ftm": 0.211148, "blk": 0.205620, "pfd": 0.123648, "oreb": 0.101541, "pf": 0.205090,
    "tov": 0.680298,
}
# Usage shares of the same statistics carry the same weights; the usage rate weighs 1.
USAGE_WEIGHTS = {**{f"pct_{s}": w for s, w in STAT_WEIGHTS.items()}, "usg_pct": 1.0}

# Per-game rates of the wide player table: Base totals, then Misc and Advanced ones.
BASE_RATE_STATS = ("fgm", "fg3m", "ftm", "oreb", "dreb", "ast", "tov", "stl", "blk", "pf", "pfd",
                   "pts", "reb", "min")
MISC_RATE_STATS = ("pts_paint", "pts_fb", "opp_pts_paint")
ADVANCED_RATE_STATS = ("poss",)

# Usage shares behind the archetype rules, in rule order, and the ones thresholded.
THRESHOLD_SHARES = ("pct_fg3m", "pct_fgm", "pct_stl", "pct_blk", "pct_oreb", "pct_dreb", "pct_ast",
                    "pct_tov", "pct_pts")
ARCHETYPE_RULES = (
    ("Shooter", ("pct_fg3m",)),
    ("Slasher", ("pct_fgm",)),
    ("Defensive", ("pct_stl", "pct_blk")),
    ("Rebounder/Big", ("pct_oreb", "pct_dreb")),
    ("Playmaker", ("pct_ast",)),
)
DEFAULT_LABEL = "Other"
# Combination rules, first match wins: class, then clauses that must all hold
# (a clause holds when any of its labels was earned).
ARCHETYPE_COMBOS = (
    ("Offensive", (("Shooter",), ("Slasher",))),
    ("Anchor", (("Defensive",), ("Rebounder/Big",))),
    ("Offensive Playmaker", (("Playmaker",), ("Shooter", "Slasher"))),
    ("Two-Way", (("Defensive",), ("Shooter", "Slasher"))),
)
ARCHETYPES = ("Offensive", "Anchor", "Offensive Playmaker", "Two-Way", "Shooter", "Slasher",
              "Defensive", "Rebounder/Big", "Playmaker", "Other")

# Usage profile of an archetype, its silhouette space and the classifier features.
PROFILE_SHARES = ("pct_fgm", "pct_fg3m", "pct_ftm", "pct_oreb", "pct_dreb", "pct_ast", "pct_tov",
                  "pct_stl", "pct_blk", "usg_pct")
DISCRIMINANT_SHARES = ("pct_oreb", "pct_dreb", "pct_ast", "pct_tov", "pct_stl", "pct_blk", "pct_pts",
                       "pct_fg3m", "pct_fgm")
FILLED_SHARES = ("usg_pct", "pct_fgm", "pct_fg3m", "pct_ftm", "pct_oreb", "pct_dreb", "pct_ast",
                 "pct_tov", "pct_stl", "pct_blk", "pct_pf", "pct_pfd")
SCATTER_PAIRS = (("fg3m_vs_ast", "pct_fg3m", "pct_ast"), ("fgm_vs_dreb", "pct_fgm", "pct_dreb"),
                 ("stl_vs_blk", "pct_stl", "pct_blk"))

# The 21 mixed features: usage, scoring and advanced shares, and four
# opponent-point rates per game (the only ones min-max scaled).
MIXED_USAGE = ("pct_fgm", "pct_fg3m", "pct_ftm", "pct_oreb", "pct_dreb", "pct_ast", "pct_tov",
               "pct_stl", "pct_blk", "pct_pf", "pct_pfd")
MIXED_SCORING = ("pct_pts_fb", "pct_pts_2pt_mr", "pct_pts_ft", "pct_pts_2pt", "pct_pts_3pt")
MIXED_ADVANCED = ("usg_pct",)
MIXED_OPPONENT = ("opp_pts_off_tov", "opp_pts_fb", "opp_pts_2nd_chance", "opp_pts_paint")
MIXED_FEATURES = MIXED_USAGE + MIXED_SCORING + MIXED_ADVANCED + MIXED_OPPONENT

# Play types in their reporting order, and the two sides.
PLAY_TYPES = ("Isolation", "Transition", "PRBallHandler", "PRRollman", "Postup", "Spotup", "Handoff",
              "Cut", "OffScreen", "Misc")
SIDES = ("Offensive", "Defensive")
OFFENSIVE_SHARES = tuple(f"{p.lower()}_offensive" for p in PLAY_TYPES)
DEFENSIVE_SHARES = tuple(f"{p.lower()}_defensive" for p in PLAY_TYPES)
ALL_SHARES = OFFENSIVE_SHARES + DEFENSIVE_SHARES

RATING_TARGETS = (("off_rating", OFFENSIVE_SHARES), ("def_rating", DEFENSIVE_SHARES),
                  ("net_rating", ALL_SHARES))
