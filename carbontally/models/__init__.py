"""Models trained on emission readings and monthly totals."""
