"""Attribution rules, metric builders and the metric registry."""
