"""DataFrame-in, DataFrame-out operators for keyed readings and text."""
