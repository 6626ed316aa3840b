"""DataFrame operators. Those that learn from data have a fit step and a lazy transform step."""
