"""Models trained on warehouse data: drift prediction, turnout forecasting and record linkage."""
