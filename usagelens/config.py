"""Analysis constants, gathered in one place and overridable per call."""

from __future__ import annotations

from dataclasses import dataclass, field

# Event names that count as a core product action ("activation signals").
SIGNAL_EVENTS: tuple[str, ...] = (
    "block_create",
    "canvas_create",
    "run_block",
    "agent_message",
    "agent_block_run",
    "agent_block_created",
)

# Product zones, in match order: an event belongs to the first zone its name starts with
# (case-sensitive, no separator required); everything else is the catch-all zone.
ZONES: tuple[str, ...] = (
    "agent",
    "block",
    "canvas",
    "app",
    "files",
    "run",
    "scheduled_job",
    "source_control",
)
OTHER_ZONE = "other"

# Depth segment labels for 1, 2-3 and 4+ zones, and their display order.
EXPLORER = "Explorer (1 zone)"
BUILDER = "Builder (2–3 zones)"
POWER_USER = "Power User (4+ zones)"
DEPTH_SEGMENTS: tuple[str, ...] = (EXPLORER, BUILDER, POWER_USER)

# Lifecycle stages by whole days since last activity: inclusive upper edges 7, 30, 60, 9999.
LIFECYCLE_EDGES: tuple[tuple[int, str], ...] = (
    (7, "New"),
    (30, "Active"),
    (60, "At-Risk"),
    (9999, "Churned"),
)

# Text tokens that mean "missing" in the raw export (compared after trim, any case).
MISSING_TOKENS: tuple[str, ...] = ("nan", "none", "null")

# Events that do not count as real product use when choosing a first-event cohort.
SYSTEM_EVENTS: tuple[str, ...] = (
    "$pageview",
    "$pageleave",
    "$autocapture",
    "$identify",
    "sign_in",
    "sign_up",
)

DAY_MICROS = 86_400_000_000
WINDOW_DAYS = 7

# Logistic-regression search grid for the inverse regularisation strength C.
C_GRID: tuple[float, ...] = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0)

# Indicator levels of the encoded model features: platform (trimmed, lower-cased) and
# operating system (trimmed, case-sensitive), with their feature names.
PLATFORM_LEVELS: tuple[tuple[str, str], ...] = (
    ("plat_web", "web"),
    ("plat_posthog_python", "posthog-python"),
)
OS_LEVELS: tuple[tuple[str, str], ...] = (
    ("os_windows", "Windows"),
    ("os_linux", "Linux"),
    ("os_mac_osx", "Mac OS X"),
    ("os_android", "Android"),
)


@dataclass(frozen=True)
class AnalysisConfig:
    """Parameters shared by the user, behaviour and feature operators."""

    signal_events: tuple[str, ...] = SIGNAL_EVENTS
    zones: tuple[str, ...] = ZONES
    window_days: int = WINDOW_DAYS
    vocabulary_size: int = 15
    test_fraction: float = 0.2
    folds: int = 5
    seed: int = 42
    c_grid: tuple[float, ...] = C_GRID
    auc_target: float = 0.60
    max_null_pct: float = 80.0
    min_null_pct: float = 50.0
    max_cardinality: int = 200
    extra: dict = field(default_factory=dict)

    @property
    def window_micros(self) -> int:
        return self.window_days * DAY_MICROS


DEFAULT = AnalysisConfig()
