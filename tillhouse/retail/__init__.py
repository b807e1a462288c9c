"""Reports on the sales, clients, baskets and stock-outs of the retail chain."""
