"""Spinlake: a listening-analytics data lake for a music service, built on PySpark."""

from spinlake.plans.audit import audit
from spinlake.plans.refresh import full_refresh, load_activity, load_catalog
from spinlake.storage.lake import Lake, Table

__all__ = ["Lake", "Table", "audit", "full_refresh", "load_activity", "load_catalog"]
