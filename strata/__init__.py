"""Track table history with Spark: CSV ingestion, SCD Type 2 loads, maintenance, audits and reports."""

from strata.operators.spec import HistorySpec
from strata.plans.dispatch import FULL_EXTRACTS, HARD_DELETE, SOFT_DELETE, Flavour
from strata.plans.staging import Staging
from strata.session import build_session
from strata.sources.config import LoadConfig, read_config
from strata.sources.lake import Lake
from strata.sources.tables import Table

__all__ = [
    "FULL_EXTRACTS",
    "HARD_DELETE",
    "SOFT_DELETE",
    "Flavour",
    "HistorySpec",
    "Lake",
    "LoadConfig",
    "Staging",
    "Table",
    "build_session",
    "read_config",
]
