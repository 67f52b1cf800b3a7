"""DataFrame -> DataFrame operators over flows, packets and lookups."""
