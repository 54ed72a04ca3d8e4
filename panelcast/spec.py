"""Panel specifications: the parameters that distinguish one forecasting target from another.

Every operator is written once against a :class:`PanelSpec`; the batter and
pitcher configurations are shipped as the two presets below.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Columns and constants of one entity x period forecasting problem."""

    kind: str
    target: str
    exposure: str
    prior_mean: float
    prior_strength: float
    age_slope: float
    digits: int | None
    min_exposure: float
    min_exposure_rowlag: float
    full_exposure: float
    higher_is_better: bool
    entity: str = "playerid"
    period: str = "season"
    group: str = "team"
    age: str = "age"
    name: str = "player"
    lag_weights: tuple[float, ...] = (5.0, 4.0, 3.0)
    decay: float = 0.85
    peak_age: int = 27
    default_age: int = 28
    warmup: int = 3
    exposure_rate_name: str = "pa_rate"


# Batters: wOBA, higher is better; plate appearances as exposure.
BATTER = PanelSpec(
    kind="bat",
    target="woba",
    exposure="pa",
    prior_mean=0.320,
    prior_strength=1000.0,
    age_slope=0.003,
    digits=3,
    min_exposure=100,
    min_exposure_rowlag=50,
    full_exposure=650,
    higher_is_better=True,
    exposure_rate_name="pa_rate",
)

# Pitchers: xFIP, lower is better; innings (as true decimals) as exposure.
PITCHER = PanelSpec(
    kind="pitch",
    target="xfip",
    exposure="ip",
    prior_mean=4.20,
    prior_strength=200.0,
    age_slope=-0.006,
    digits=2,
    min_exposure=30,
    min_exposure_rowlag=30,
    full_exposure=200,
    higher_is_better=False,
    exposure_rate_name="ip_rate",
)
