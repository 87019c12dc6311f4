"""DataFrame steps: preparation, feature chain, per-group moments and ridge solves, message codec, ordering."""
