"""Parameters of one exposure run."""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from dataclasses import dataclass

TOUCHED = "touched"
ASSIGNED = "assigned"
MODES = (TOUCHED, ASSIGNED)

# Code of the mode in the run audit and in the text entry point: 1 touched, 0 assigned.
MODE_CODES = {TOUCHED: 1, ASSIGNED: 0}

PAGE_WINDOW_TIME = "time"
PAGE_WINDOW_ID_BOUNDS = "id_bounds"

FIRST_BY_SUBSESSION = "subsession"
FIRST_BY_TIME = "time"


@dataclass(frozen=True)
class ExperimentSpec:
    """What to compute: which experiment(s), which window, which exposure rule.

    feature_id      one experiment, or None for every experiment that has variants
    start_date      first day of the window (from 00:00:00)
    end_date        last bound of the window: the window ends at 00:00:00 of this date, inclusive
    mode            'touched': an assignment counts only if its experiment's code ran
                    'assigned': every in-window assignment counts
    pages           page ids; when non-empty only sessions that viewed one of them in the
                    window keep their subsessions
    page_window     'time': page views by time_stamp within the window;
                    'id_bounds': page views by navigation_id between ids probed at the two dates
    xday            carried into the run audit only
    first_by        'subsession': a visitor's first exposure is their smallest subsession id;
                    'time': their earliest exposure time, ties by smallest subsession id
    clean_sessions_only  drop excluded sessions before the stage, so visitors survive on clean ones
    drop_alt_control     drop visitors whose first subsession carries the alternate control
    run_ts          the record_update_stamp of every published row
    touch_groups    columns of the touches by which a stage to be stored is kept apart, for
                    example whether they came in time
    """

    feature_id: int | None
    start_date: dt.date
    end_date: dt.date
    mode: str = TOUCHED
    pages: tuple[int, ...] = ()
    page_window: str = PAGE_WINDOW_TIME
    xday: int | None = None
    first_by: str = FIRST_BY_SUBSESSION
    clean_sessions_only: bool = False
    drop_alt_control: bool = False
    run_ts: dt.datetime | None = None
    pages_text: str | None = None
    touch_groups: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        if self.start_date > self.end_date:
            raise ValueError(f"start_date {self.start_date} is after end_date {self.end_date}")
        if self.page_window not in (PAGE_WINDOW_TIME, PAGE_WINDOW_ID_BOUNDS):
            raise ValueError(f"unknown page_window {self.page_window!r}")
        if self.first_by not in (FIRST_BY_SUBSESSION, FIRST_BY_TIME):
            raise ValueError(f"unknown first_by {self.first_by!r}")
        if self.touch_groups and not self.touched:
            raise ValueError(f"touch_groups need mode {TOUCHED!r}, got {self.mode!r}")
        object.__setattr__(self, "pages", tuple(int(p) for p in self.pages))

    @property
    def window_start(self) -> dt.datetime:
        return dt.datetime.combine(self.start_date, dt.time())

    @property
    def window_end(self) -> dt.datetime:
        return dt.datetime.combine(self.end_date, dt.time())

    @property
    def touched(self) -> bool:
        return self.mode == TOUCHED

    @property
    def mode_code(self) -> int:
        return MODE_CODES[self.mode]

    @property
    def stamp(self) -> dt.datetime:
        return self.run_ts or dt.datetime.now().replace(microsecond=0)

    def replace(self, **changes) -> "ExperimentSpec":
        return dataclasses.replace(self, **changes)


_PAGE_ID = re.compile(r"^\s*(\d+)\s*$")


def parse_pages(text: str | None) -> tuple[int, ...]:
    """Page list as given to the text entry point: comma separated ids, optional spaces.

    The filter applies only when the text is longer than one character, so a
    one-character list such as '3', and null or empty text, mean no page filter.
    """
    if text is None or len(text) <= 1:
        return ()
    ids = []
    for part in text.split(","):
        m = _PAGE_ID.match(part)
        if not m:
            raise ValueError(f"page list {text!r}: {part!r} is not a page id")
        ids.append(int(m.group(1)))
    return tuple(ids)


def parse_run_args(
    start_date: str,
    end_date: str,
    feature_id: str,
    fvt: str,
    xday: str | None,
    pages: str | None,
    run_ts: dt.datetime | None = None,
) -> ExperimentSpec:
    """Build a spec from the six text parameters of the classic procedure call.

    fvt '1' is touched mode and '0' assigned mode; anything else is rejected, as is a
    start after the end. Everything is checked before any data is read.
    """
    try:
        start = dt.date.fromisoformat(start_date.strip())
        end = dt.date.fromisoformat(end_date.strip())
    except (AttributeError, ValueError) as exc:
        raise ValueError(f"dates must be YYYY-MM-DD: {start_date!r}, {end_date!r}") from exc
    try:
        feature = int(str(feature_id).strip())
    except ValueError as exc:
        raise ValueError(f"feature id must be an integer: {feature_id!r}") from exc
    codes = {str(v): k for k, v in MODE_CODES.items()}
    mode = codes.get(str(fvt).strip())
    if mode is None:
        raise ValueError(f"mode must be '1' (touched) or '0' (assigned), got {fvt!r}")
    xday_value = None
    if xday is not None and str(xday).strip() != "":
        try:
            xday_value = int(str(xday).strip())
        except ValueError as exc:
            raise ValueError(f"xday must be an integer: {xday!r}") from exc
    return ExperimentSpec(
        feature_id=feature,
        start_date=start,
        end_date=end,
        mode=mode,
        pages=parse_pages(pages),
        xday=xday_value,
        run_ts=run_ts,
        pages_text=pages,
    )
