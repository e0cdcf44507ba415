"""Planning parameters and the vocabularies the cleaning rules rely on.

Everything a job needs besides its input tables lives in one frozen
``PlanConfig`` so that a run is fully described by (tables, config).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

# Planning vocabularies: the six size codes and the six region codes.
VALID_SIZES = ("XS", "S", "M", "L", "XL", "XXL")
VALID_REGIONS = ("SCL", "LIM", "BOG", "GRU", "EZE", "MIA")
UNKNOWN_SIZE = "UNK"
UNKNOWN_REGION = "UNK_REGION"

# Size spellings that map to a code, after trimming and upper-casing.
# Issues accept all three alias groups, returns only the first two and
# stock counts none.
SIZE_ALIASES_ISSUES = {
    "EXTRA LARGE": "XL",
    "EXTRA-LARGE": "XL",
    "LL": "L",
    "LARGE LARGE": "L",
    "XSMALL": "XS",
    "X-SMALL": "XS",
}
SIZE_ALIASES_RETURNS = {
    "EXTRA LARGE": "XL",
    "EXTRA-LARGE": "XL",
    "LL": "L",
    "LARGE LARGE": "L",
}
SIZE_ALIASES_INVENTORY: dict[str, str] = {}

# City names that map to a region code, after trimming and lower-casing.
REGION_CITY_NAMES = {
    "santiago": "SCL",
    "stgo": "SCL",
    "lima": "LIM",
    "bogota": "BOG",
    "bogotá": "BOG",
    "sao paulo": "GRU",
    "buenos aires": "EZE",
    "miami": "MIA",
}

# Garment categories by exact item name; anything else is OTHER_CATEGORY.
ITEM_CATEGORIES = {
    "Camisa": "Parte Superior",
    "Corbata": "Parte Superior",
    "Pantalon": "Parte Inferior",
    "Chaqueta": "Abrigo",
    "Chaleco": "Abrigo",
    "Zapatos": "Calzado",
}
OTHER_CATEGORY = "Otro"

# Values the loader treats as missing and stores as '' (exact, case-sensitive,
# untrimmed), the usual NA spellings of spreadsheet and dataframe exports.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Stock status lights of the weekly KPIs and priority bands of the plan.
STATUS_STOCKOUT, STATUS_CRITICAL, STATUS_LOW, STATUS_OK = "STOCKOUT", "CRITICO", "BAJO", "OK"
PRIORITY_STOCKOUT = "P1 - STOCKOUT"
PRIORITY_CRITICAL = "P2 - CRITICO"
PRIORITY_LOW = "P3 - BAJO"
PRIORITY_OK = "P4 - OK"

# Alert feed vocabulary: type, severity, owner and detail texts.
ALERT_STOCKOUT = ("STOCKOUT_RISK", "P1", "Procurement")
ALERT_SIZE_QUALITY = ("DATA_QUALITY_SIZE", "P2", "Data Engineering")
ALERT_DRIFT = ("FORECAST_DRIFT", "P2", "Demand Planning")
ALERT_NOT_APPLICABLE = "N/A"
DETAIL_DRIFT = "Demanda real fuera del rango conservador-estres"

# Business labels of the buyer export, in plan column order.
EXPORT_LABELS = (
    "Region", "Prenda", "Talla", "Stock_Actual", "Punto_Reorden",
    "Stock_Seguridad", "Demanda_Anual_Base", "Demanda_Anual_Estres",
    "Compra_Recomendada_Base", "Compra_Escenario_Estres", "Prioridad",
    "Ranking_Criticidad",
)


@dataclass(frozen=True)
class PlanConfig:
    """Parameters of a planning run.

    Dates are Python ``date`` objects; ratios that take part in exact
    rounding are ``Decimal`` so that no binary float enters them.
    """

    # Forecast horizon: weeks are the Sundays on or before start + 7k <= end.
    horizon_start: dt.date = dt.date(2027, 1, 1)
    horizon_end: dt.date = dt.date(2027, 12, 31)
    # History span used when idle weeks are counted as zero demand.
    history_start: dt.date = dt.date(2022, 1, 1)
    history_end: dt.date = dt.date(2025, 12, 31)
    # Run date of the alert feed and of date-relative reports.
    as_of: dt.date = dt.date(2026, 1, 1)
    # Stress scenario uplift over the base (or the 90th percentile).
    stress_uplift: Decimal = Decimal("1.2")
    # Lower drift bound as a fraction of the conservative forecast.
    drift_low_factor: Decimal = Decimal("0.5")
    # z-score of the 95 percent service level.
    service_z: float = 1.645
    # Lead time defaults for pairs without a usable quote.
    default_lead_time_days: float = 14.0
    default_lead_time_stddev: float = 2.0
    # BAJO / P3 threshold as a multiple of lead time or reorder point.
    low_stock_factor: float = 1.5
    # Share of unknown sizes above which a region raises a quality alert.
    unknown_size_limit: float = 0.10
    # Margin added to forecasts of regions under a size-quality alert.
    quality_margin: Decimal = Decimal("1.1")
    # Cover in weeks (False, the published KPI) or in days (True).
    consistent_units: bool = False
    # Missing-date rate above which a raw feed is flagged.
    missing_date_limit: float = 0.15
    # Snapshot age, in days, from which a stock count is stale.
    stale_after_days: int = 7
    # Consecutive drifting weeks that escalate an SKU.
    persistent_drift_weeks: int = 3
    # Number of SKUs in the executive top list.
    top_k: int = 10
    # Recent-window refit length in months.
    recent_months: int = 3

    def with_(self, **changes) -> "PlanConfig":
        """Return a copy with some parameters changed."""
        return replace(self, **changes)


DEFAULT_CONFIG = PlanConfig()
