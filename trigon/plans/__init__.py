"""The jobs users run: one function per query, taking a session and a table folder."""
