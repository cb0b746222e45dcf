"""Raw table readers with declared schemas and the experiment catalogue."""

from splitlens.sources.catalog import (current_windows, experiment_catalog, experiment_phases,
                                       phase_window, running_experiments)
from splitlens.sources.tables import TABLES, Sources, read_table, source_scan

__all__ = ["TABLES", "Sources", "current_windows", "experiment_catalog", "experiment_phases",
           "phase_window", "read_table", "running_experiments", "source_scan"]
