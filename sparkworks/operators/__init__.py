"""DataFrame-to-DataFrame operators: words, sampling, links, graphs, cells, ML, sketches."""
