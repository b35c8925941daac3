"""Reports, marts, models and dashboard datasets: functions from a Tables bundle (or a mart) to a DataFrame."""
