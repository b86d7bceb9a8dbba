"""Jobs: each reads tables under a root folder and returns (or writes) a result."""
