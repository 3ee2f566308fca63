"""The five reports that populate the summary tables, and their shared catalog joins."""
