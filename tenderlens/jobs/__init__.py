"""Jobs that write to storage: cleaning, loading, modelling and applying deliveries."""
