"""Dataflows composed from the operators: extract, stage, sync and replays."""

from tidemark.plans.extract import ExtractResult, effective_cutoff, extract_all, extract_table
from tidemark.plans.stage import StageResult, prepare_batch, stage_all, stage_landed, stage_table

__all__ = [
    "ExtractResult",
    "StageResult",
    "effective_cutoff",
    "extract_all",
    "extract_table",
    "prepare_batch",
    "stage_all",
    "stage_landed",
    "stage_table",
]
