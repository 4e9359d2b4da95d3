"""Record sources and article storage: topics, tables and directories."""
