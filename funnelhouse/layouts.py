"""The two CRM export layouts and their silver column mappings."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """Column definitions for one export type."""

    name: str
    columns: dict[str, str]
    """Mapping of CSV header names to silver column names, in export order."""
    added: tuple[str, ...] = ()
    """Silver columns added as null strings when missing from the export."""
    stored_as: dict[str, str] = field(default_factory=dict)
    """Table column aliases for headers that would collide, since Spark column names are case-insensitive."""

    @property
    def table_columns(self) -> dict[str, str]:
        """Mapping of table column names to CSV header names."""
        return {self.stored_as.get(header, header): header for header in self.columns}

    @property
    def silver_names(self) -> dict[str, str]:
        """Mapping of table column names to silver column names."""
        return {
            column: self.columns[header]
            for column, header in self.table_columns.items()
        }


# Header-to-silver column mapping for the leads export.
LEADS = Layout(
    name="leads",
    columns={
        "id": "id",
        "created_at": "dt_criacao",
        "name": "nome",
        "email": "email",
        "ddi": "ddi",
        "phone": "fone",
        "complete_phone": "fone_completo",
        "organization_name": "de_organizacao",
        "tags": "tags",
        "status": "status_atual",
        "stage": "estagio",
        "value": "valor",
        "lost_status": "status_perda",
        "user_email": "usuario_email",
        "user_name": "usuario_nome",
        "user_phone": "usuario_fone",
        "user_link": "usuario_link",
        "origin": "de_origem",
        "won_at": "dt_ganho",
        "lost_at": "dt_perda",
        "doc": "documento",
        "username": "username",
        "valid_phone": "fone_validado",
        "area_de_atuacao": "area_de_atuacao",
        "principais_desafios": "principais_desafios",
        "como_ficou_sabendo_d": "como_ficou_sabendo_d",
        "disposicao_de_invest": "disposicao_de_invest",
        "media_de_faturamento": "media_de_faturamento",
        "meta_para_os_proximo": "meta_para_os_proximo",
        "momento_atual_na_jor": "momento_atual_na_jor",
        "o_que_voce_espera_co": "o_que_voce_espera_co",
        "link_do_forms": "link_do_forms",
        "meta_de_faturamento": "meta_de_faturamento",
        "perfil_profissional": "perfil_profissional",
        "para_crescer_um_nego": "para_crescer_um_nego",
        "principal_objetivo_h": "principal_objetivo_h",
        "qual_e_o_maior_obsta": "qual_e_o_maior_obsta",
        "qual_e_sua_prioridad": "qual_e_sua_prioridad",
        "sua_posicao_no_merca": "sua_posicao_no_merca",
        "deal_notes": "notas_negociacao",
        "duplicate_phone": "fone_duplicado",
        "whatsapp_number": "whatsapp",
        "user": "user",
        "currency": "moeda",
        "user_id": "userId",
        "instagram": "instagram",
        "contact_notes": "notas_contato",
    },
)

# Header-to-silver column mapping for the closing team's export, plus the silver columns it lacks.
CLOSER = Layout(
    name="closer",
    columns={
        "id": "id",
        "created_at": "dt_criacao",
        "name": "nome",
        "email": "email",
        "ddi": "ddi",
        "phone": "fone",
        "complete_phone": "fone_completo",
        "organization_name": "de_organizacao",
        "tags": "tags",
        "status": "status_atual",
        "stage": "estagio",
        "value": "valor",
        "lost_status": "status_perda",
        "user_email": "usuario_email",
        "user_name": "usuario_nome",
        "user_phone": "usuario_fone",
        "user_link": "usuario_link",
        "lost_at": "dt_perda",
        "won_at": "dt_ganho",
        "valid_phone": "fl_fone_validado",
        "deal_notes": "notas_negociacao",
        "employees": "funcionarios",
        "faturamento": "faturamento",
        "de_acordo_com_invest": "de_acordo_com_invest",
        "userId": "userid",
        "userid": "userid",
        "role": "funcao",
        "segment": "segmento",
        "url": "url",
        "contact_notes": "anotacao_contato",
        "user_id": "usuario_id",
        "city": "cidade",
        "state": "uf",
        "currency": "moeda",
        "duplicate_phone": "fone_duplicado",
        "acesso_instagram": "acesso_instagram",
        "user": "usuario",
    },
    added=(
        "fone_whatsapp",
        "documento",
        "aplicativo",
        "anuncio_id",
        "anuncio_nome",
        "formulario_id",
        "formulario_nome",
        "campanha_id",
        "campanha_nome",
    ),
    stored_as={"userId": "userid_alt"},
)

# Numeric and date silver columns in both layouts.
INTEGER_COLUMNS = ("id", "ddi", "fone", "fone_completo")
AMOUNT_COLUMNS = ("valor",)
DATE_COLUMNS = ("dt_criacao", "dt_ganho", "dt_perda")

# The multiple-choice questions of the sign-up form.
CHOICE_QUESTIONS = (
    "area_de_atuacao",
    "como_ficou_sabendo_d",
    "disposicao_de_invest",
    "media_de_faturamento",
    "meta_para_os_proximo",
    "momento_atual_na_jor",
    "meta_de_faturamento",
    "perfil_profissional",
    "para_crescer_um_nego",
    "principal_objetivo_h",
    "qual_e_o_maior_obsta",
    "qual_e_sua_prioridad",
    "sua_posicao_no_merca",
)
