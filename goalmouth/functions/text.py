"""Column expressions for parsing numeric strings and formatting display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _extract_digits(text_col: str, max_digits: int) -> Column:
    trimmed = F.trim(text_col)
    return F.when(trimmed.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), trimmed)


def parse_int(text_col: str) -> Column:
    """Parse up to 9 digits as an int, ignoring surrounding spaces; null for ``1.81`` or ``-1``."""
    return _extract_digits(text_col, 9).cast("int")


def parse_id(text_col: str) -> Column:
    """Parse up to 18 digits as an id, ignoring surrounding spaces; null for anything else."""
    return _extract_digits(text_col, 18).cast("long")


def parse_canonical_id(text_col: str) -> Column:
    """Parse an id that round-trips to the same string; null for ``007``, ``+7`` or padded text."""
    parsed_id = F.col(text_col).try_cast("long")
    return F.when(parsed_id.cast("string") == F.col(text_col), parsed_id)


def fixture_label(home_col: str = "home_name", away_col: str = "away_name") -> Column:
    """Format a fixture as ``Home vs Away``; null if a name is missing."""
    return F.concat(home_col, F.lit(" vs "), away_col)


def scoreline(
    home_col: str = "home_name",
    home_goals_col: str = "homegoalcount",
    away_goals_col: str = "awaygoalcount",
    away_col: str = "away_name",
) -> Column:
    """Format a result as ``Home 3-1 Away``; null if any part is missing."""
    score = F.concat(
        F.col(home_goals_col).cast("string"),
        F.lit("-"),
        F.col(away_goals_col).cast("string"),
    )
    return F.concat(home_col, F.lit(" "), score, F.lit(" "), away_col)
