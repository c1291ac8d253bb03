"""Jobs: reports, record checks, loads, removals, layout and export, each a DataFrame plan."""
