"""Analyses of the silver table: trends, comparisons, rankings, summaries and samples."""
