"""DataFrame -> DataFrame operators over decoded events and typed tables."""
