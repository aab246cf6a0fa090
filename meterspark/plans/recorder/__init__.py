"""Jobs that process home recorder data: snapshots, exports, database files and settings."""
