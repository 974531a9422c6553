"""Composable DataFrame-to-DataFrame operators."""
