"""DataFrame-to-DataFrame transformations. These do not publish any output."""
