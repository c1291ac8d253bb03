"""Writers: report documents (JSON, XML) and the run-by-run store of loaded tables."""
