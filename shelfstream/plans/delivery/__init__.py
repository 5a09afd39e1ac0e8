"""Message delivery to subscriptions and clients."""
