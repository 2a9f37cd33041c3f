"""Raw table schemas, readers and table writers."""

from .schemas import RAW_SCHEMAS, CRM_SOURCES
from .tables import CrmSources, read_raw, read_sources, table_path

__all__ = ["RAW_SCHEMAS", "CRM_SOURCES", "CrmSources", "read_raw", "read_sources", "table_path"]
from .sinks import committed_versions, latest_version, materialize, publish_table, read_table

__all__ += ["committed_versions", "latest_version", "materialize", "publish_table", "read_table"]
