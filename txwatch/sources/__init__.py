"""Reading and writing the stage tables, and loading landed JSON files."""

from txwatch.sources.tables import (
    TableStore,
    load_input,
    publish_table,
    read_table,
    refresh_table,
    workspace_dir,
)

__all__ = ["TableStore", "load_input", "publish_table", "read_table", "refresh_table", "workspace_dir"]
