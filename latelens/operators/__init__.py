"""DataFrame-to-DataFrame operators of the fulfilment risk engine."""
