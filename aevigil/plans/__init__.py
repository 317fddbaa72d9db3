"""Jobs that combine operators: the seven-summary batch plan and query entry points."""
