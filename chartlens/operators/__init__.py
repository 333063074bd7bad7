"""Reusable DataFrame operators: top-N and arg-max per group, min-max
scaling, country lookup, title profiles, k-means and silhouette, exact
medians, consecutive-day runs and connected components."""
