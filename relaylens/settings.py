"""Shared job settings: reporting date, lookback windows, weights and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal

from relaylens.functions.documents import parse_json_path
from relaylens.functions.sql import literal
from relaylens.functions.times import utc_day
from relaylens.functions.zaps import AMOUNT_PATH
from relaylens.kinds import CONTACT_LIST, NOTE, PROFILE, REACTION, REPOST, ZAP

# Default weights per event kind for account activity, note engagement and trending scores.
# Trending scores weight payments more heavily.
ACTION_WEIGHTS = {PROFILE: 1, NOTE: 2, CONTACT_LIST: 1, REPOST: 3, REACTION: 1, ZAP: 5}
ENGAGEMENT_POINTS = {NOTE: 2, REPOST: 3, REACTION: 1, ZAP: 1}
TRENDING_POINTS = {REPOST: 3, REACTION: 1, ZAP: 10}

UTC_TODAY = utc_day("current_timestamp()")


@dataclass(frozen=True)
class Settings:
    """Run parameters. Lookback windows are measured in UTC days before ``today`` and have no upper bound.

    ``today`` is never read from the system clock, which keeps runs reproducible; a scheduler passes in
    its logical date. With ``rolling`` enabled, lookbacks are instead relative to ``clock``, a SQL
    expression evaluated at query time. Published views get this expression from their target.
    ``zap_amount_by`` controls how models extract the amount from a payment request: at
    ``zap_amount_path`` (``"position"``) or from the ``amount`` tag (``"name"``). With
    ``count_copies`` disabled, models deduplicate events across relays before counting them.
    """

    today: date = date(2024, 1, 30)
    rolling: bool = False
    clock: str = UTC_TODAY

    lookback_days: int = 3
    full_refresh_days: int = 90
    zap_lookback_days: int = 30
    top_notes_lookback_days: int = 1
    top_notes_limit: int = 100
    count_copies: bool = True

    action_weights: Mapping[int, int] = field(default_factory=ACTION_WEIGHTS.copy)
    engagement_points: Mapping[int, int] = field(default_factory=ENGAGEMENT_POINTS.copy)
    trending_points: Mapping[int, int] = field(default_factory=TRENDING_POINTS.copy)
    points_per_sat: Decimal = Decimal("0.1")
    zap_amount_by: str = "position"
    zap_amount_path: str = AMOUNT_PATH

    username_frequency_threshold: int = 5
    description_frequency_threshold: int = 3
    follower_ratio_threshold: float = 0.10

    def __post_init__(self) -> None:
        if self.zap_amount_by not in ("position", "name"):
            raise ValueError(
                f"zap_amount_by must be position or name, not {self.zap_amount_by!r}"
            )
        parse_json_path(self.zap_amount_path)
        for weights, defaults in (
            (self.action_weights, ACTION_WEIGHTS),
            (self.engagement_points, ENGAGEMENT_POINTS),
            (self.trending_points, TRENDING_POINTS),
        ):
            if weights.keys() != defaults.keys():
                raise ValueError(
                    f"{dict(weights)} must weigh exactly the kinds {list(defaults)}"
                )

    def days_ago(self, days: int) -> date:
        """Return the start date of a lookback window of ``days`` days."""
        return self.today - timedelta(days=days)

    def days_ago_sql(self, days: int) -> str:
        """Return :meth:`days_ago` as SQL. If ``rolling``, the date is relative to ``clock`` at query time."""
        if self.rolling:
            return f"date_sub({self.clock}, {days:d})"
        return literal(self.days_ago(days))


DEFAULTS = Settings()
