"""panelcast: next-period forecasting over entity x period panels on Spark.

The package assembles player-season panels from landed leaderboard feeds,
builds gap-aware lag features and a shrinkage baseline, fits MLlib models
under walk-forward validation, blends them and produces backtests, trends
and rankings.  Everything is expressed as DataFrame / Spark SQL / MLlib work
so that Catalyst plans it and the cluster runs it.
"""

from panelcast.spec import BATTER, PITCHER, PanelSpec

__all__ = ["BATTER", "PITCHER", "PanelSpec"]
