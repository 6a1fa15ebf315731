"""DataFrame operators: summaries, quantiles, correlations, bins, reshaping, sampling,
scaling, ranking metrics, models, topics and correspondence analysis."""
