"""DataFrame -> DataFrame operators. Each takes and returns DataFrames (plus plain options) and
reads no clock and no global state."""
