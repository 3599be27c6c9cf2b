"""Registry of a lake's streaming views and their output tables."""

from __future__ import annotations

from functools import partial

from tickmood.plans.maintenance import MaintenancePolicy
from tickmood.schemas import MARKET_FEED
from tickmood.sources.lake import Lake
from tickmood.streaming import attention, ticks, windows
from tickmood.streaming.runner import Pace, run

_SILVER_VIEWS = {
    "buzz-windows": attention.start_buzz_windows,
    "buzz-sessions": attention.start_buzz_sessions,
    "news-trading": attention.start_news_trading,
}
_ORDER_INDEPENDENT_VIEWS = {
    "distinct-ticks": ticks.start_distinct_ticks,
    "quotes": ticks.start_quote_board,
    "deadline-windows": windows.start_deadline_windows,
}
_ARRIVAL_ORDERED_VIEWS = {
    "tick-changes": ticks.start_tick_changes,
    "price-alerts": ticks.start_price_alerts,
    "open-windows": windows.start_open_windows,
    "closed-windows": windows.start_closed_windows,
}
VIEWS = {**_ORDER_INDEPENDENT_VIEWS, **_ARRIVAL_ORDERED_VIEWS, **_SILVER_VIEWS}


def run_view(
    lake: Lake,
    name: str,
    trigger: Pace = Pace(),
    horizon_minutes: int | None = windows.STATE_RETENTION_MINUTES,
) -> None:
    """Run the stream for one of ``VIEWS``. Views that depend on arrival order read whole bronze commits."""
    if name in _SILVER_VIEWS:
        run(VIEWS[name](lake, trigger))
        return
    bronze = lake.landing(
        MARKET_FEED,
        trigger.files_per_batch if name in _ORDER_INDEPENDENT_VIEWS else None,
    )
    options = {"horizon_minutes": horizon_minutes} if name == "open-windows" else {}
    monitor = (
        partial(windows.record_lateness, lake) if name == "closed-windows" else None
    )
    run(VIEWS[name](bronze, lake, pace=trigger, **options), watch=monitor)


def get_view_maintenance_targets(lake: Lake) -> list[MaintenancePolicy]:
    """Return compaction policies for the non-empty view tables. The change log is excluded, as other jobs stream it."""
    tables = [
        ticks.get_distinct_tick_table(lake),
        ticks.get_latest_quote_table(lake),
        ticks.get_price_alert_table(lake),
        windows.get_open_window_table(lake),
        windows.get_overflow_tick_table(lake),
        windows.get_deadline_window_table(lake),
        *(windows.get_arrived_tick_table(lake, is_late) for is_late in (False, True)),
        attention.get_buzz_window_table(lake),
        attention.get_buzz_session_table(lake),
        attention.get_news_trading_table(lake),
    ]
    return [
        MaintenancePolicy(table.path.rpartition("/")[2], table)
        for table in tables
        if table.days()
    ]
