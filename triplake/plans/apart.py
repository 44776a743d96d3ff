"""Run one job over many periods and leave out only those that fail."""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable

log = logging.getLogger(__name__)


def apart(periods: list[Hashable], load: Callable[[list], dict]) -> tuple[dict, dict[Hashable, str]]:
    """What ``load`` returns per period, and the error of each period that fails.

    All periods go through one call.  If it fails, each half is tried on its own, and so
    on, so one bad period among many costs a few more jobs instead of one job per period.
    ``load`` must write nothing for a call that fails.
    """
    if not periods:
        return {}, {}
    try:
        return load(periods), {}
    except Exception as exc:  # bad values or an unreadable file in one of the periods
        if len(periods) == 1:
            log.warning("%s failed: %s", periods[0], exc)
            return {}, {periods[0]: f"{type(exc).__name__}: {exc}"}
    half = len(periods) // 2
    (done, failed), (more_done, more_failed) = (apart(part, load) for part in (periods[:half], periods[half:]))
    return {**done, **more_done}, {**failed, **more_failed}
