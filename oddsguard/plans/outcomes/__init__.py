"""The market catalogue and price calibration against resolved outcomes."""
