"""Producer payload analysis: parsed events, parse failures and schema violations."""
