"""DataFrame-to-DataFrame transformations that neither depend on paths nor publish output."""
