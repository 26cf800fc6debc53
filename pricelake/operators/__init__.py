"""DataFrame -> DataFrame operators over observations, rates and series."""
