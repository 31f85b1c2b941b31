"""Writers: tables, xlsx workbooks, rule findings and loader input files."""
