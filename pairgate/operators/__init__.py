"""DataFrame operators over bounded records. They do not read tables or hard-code topic names."""
