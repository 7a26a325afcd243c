"""Rules defining each token's supply, volume and users, and the scans that apply them."""

from pegledger.tokens.definitions import STABLECOINS, USDC, USDN, SupplyFlow, Token

__all__ = ["STABLECOINS", "USDC", "USDN", "SupplyFlow", "Token"]
