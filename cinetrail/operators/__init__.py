"""DataFrame-to-DataFrame operators: histories, transitions, ranking, genres,
tags, reports, audits, graph measures and approximate statistics."""
