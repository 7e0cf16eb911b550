"""Column expressions for goal fields: match clock, goal type, player ids and surrogate key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's markers in a goal's ``extra`` field, and its sentinel id for an unknown player or team.
PENALTY_MARKER = "(PG)"
OWN_GOAL_MARKER = "(OG)"
UNKNOWN_ID = -1

# A valid match clock, such as ``38`` or ``90+3``.
CLOCK_PATTERN = r"\A[0-9]{1,3}(\+[0-9]{1,3})?\z"
_CLOCK_MINUTE_MULTIPLIER = 1_000

GOAL_IDS_PER_MATCH = 1_000
_MAX_PACKED_MATCH_ID = 2**63 // GOAL_IDS_PER_MATCH - 1


def encode_clock(clock: Column) -> Column:
    """Encode a match clock as a sortable integer, such as 90003 for ``90+3``; null if malformed."""
    minute = F.substring_index(clock, "+", 1).cast("int")
    added_time = F.when(
        clock.contains("+"), F.substring_index(clock, "+", -1).cast("int")
    ).otherwise(0)
    return F.when(
        clock.rlike(CLOCK_PATTERN), minute * _CLOCK_MINUTE_MULTIPLIER + added_time
    )


def decode_clock(encoded_clock: Column) -> dict[str, Column]:
    """Split an encoded match clock into ``minute`` and ``added`` time."""
    minute = (encoded_clock / _CLOCK_MINUTE_MULTIPLIER).cast("int")
    return {"minute": minute, "added": encoded_clock % _CLOCK_MINUTE_MULTIPLIER}


def parse_goal_clock(clock_col: str = "time") -> dict[str, Column]:
    """Parse a match clock into ``minute`` and ``added`` time, both null if it is malformed."""
    return decode_clock(encode_clock(F.col(clock_col)))


def classify_goal(
    marker_col: str = "extra", own_goal_marker: str = OWN_GOAL_MARKER
) -> Column:
    """Classify a goal as ``regular``, ``penalty``, ``own_goal`` or ``other`` (unknown marker)."""
    marker = F.col(marker_col)
    return (
        F.when(marker.isNull(), "regular")
        .when(marker == PENALTY_MARKER, "penalty")
        .when(marker == own_goal_marker, "own_goal")
        .otherwise("other")
    )


def is_own_goal(marker_col: str = "extra") -> Column:
    """Return whether the goal was an own goal. Never null."""
    return F.col(marker_col).eqNullSafe(OWN_GOAL_MARKER)


def is_penalty(marker_col: str = "extra") -> Column:
    """Return whether the goal was a penalty. Never null."""
    return F.col(marker_col).eqNullSafe(PENALTY_MARKER)


def is_known_id(id_col: str) -> Column:
    """Return whether an id is not ``UNKNOWN_ID``. Null for a null id, which filters also drop."""
    return F.col(id_col) != UNKNOWN_ID


def goal_id(match_id_col: str = "match_id", goal_no_col: str = "goal_no") -> Column:
    """Build a surrogate key from the match id and goal number that is stable across loads.

    Goal 3 of match 42 gets 42003. Out-of-range pairs are hashed to negative values, so they
    cannot collide with a packed key.
    """
    match_id = F.col(match_id_col)
    goal_no = F.col(goal_no_col)
    in_range = match_id.between(0, _MAX_PACKED_MATCH_ID) & (
        goal_no < GOAL_IDS_PER_MATCH
    )
    hashed_id = F.xxhash64(match_id, goal_no).bitwiseOR(-(2**63))
    return F.when(in_range, match_id * GOAL_IDS_PER_MATCH + goal_no).otherwise(
        hashed_id
    )


def per_90(count: Column, minutes_col: str = "minutes") -> Column:
    """Convert a count to a rate per 90 minutes played."""
    return count * 90 / F.col(minutes_col)


def points_for_margin(margin: Column) -> Column:
    """Return the league points for a goal margin: 3 for a win, 1 for a draw, otherwise 0."""
    return F.when(margin > 0, 3).when(margin == 0, 1).otherwise(0)
