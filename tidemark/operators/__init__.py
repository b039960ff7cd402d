"""DataFrame operators: windows, watermarks, order statistics, sequences, ranking, user window code."""
