"""Consolidate heterogeneous sales feeds into a single table and report on it with Spark."""

from salesweave.feeds import COMPANY_A, COMPANY_B, Feed
from salesweave.plans.silver.unify import unify
from salesweave.sources.lake import Lake
from salesweave.sources.warehouse import Warehouse

__all__ = ["COMPANY_A", "COMPANY_B", "Feed", "Lake", "Warehouse", "unify"]
