"""Predictive models of the shop's history. Each is trained only on rows before a cut-off date."""
